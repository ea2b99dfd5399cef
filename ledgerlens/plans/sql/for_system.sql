SELECT * FROM eks_postings WHERE asnu_code_fk = '9000'
