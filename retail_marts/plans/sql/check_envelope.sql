-- check envelope
SELECT envelope_id, declared, held,
       held > 0 AND declared IS NOT NULL AND declared = held AS passed
FROM envelope_counts
