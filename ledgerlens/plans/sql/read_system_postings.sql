SELECT * FROM eks_postings
