SELECT a.usl_div_sk, a.usl_div_dp_code, least(a.filial_code_fk, b.filial_code_fk) AS filial_code_a,
       greatest(a.filial_code_fk, b.filial_code_fk) AS filial_code_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end
FROM filial_map a JOIN filial_map b
  ON a.usl_div_sk = b.usl_div_sk AND a.usl_div_dp_code = b.usl_div_dp_code
 AND (a.filial_code_fk, a.start_date, a.end_date, a.usl_div_code, a.usl_div_name) < (b.filial_code_fk, b.start_date, b.end_date, b.usl_div_code, b.usl_div_name)
WHERE a.end_date IS NOT NULL AND b.end_date IS NOT NULL AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
