-- The valid Avro entities, repeats and all versions included.
SELECT * FROM avro_entities
