SELECT * FROM purpose_rules
