-- Every record of the mixed topic with its type.
SELECT * FROM typed_records
