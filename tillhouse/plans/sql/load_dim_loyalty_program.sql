SELECT DISTINCT loyality_program_id, program_name, tier_level, points_multiplier, annual_fee
FROM stg_sales
WHERE trim(loyality_program_id, ' ') != ''
