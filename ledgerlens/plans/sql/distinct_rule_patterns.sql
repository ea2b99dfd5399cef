SELECT DISTINCT payment_purpose_pattern FROM purpose_rules WHERE asnu_code_fk = '9000' AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE'
