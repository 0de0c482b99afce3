SELECT * FROM dtl
