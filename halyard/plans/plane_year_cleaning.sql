SELECT tailnum,
       CASE WHEN regexp_full_match(year, '[0-9]+') AND TRY_CAST(year AS INTEGER) > 0
            THEN TRY_CAST(year AS INTEGER) END AS built_year,
       aircraft_type, engine_type,
       (coalesce(trim(type), '') = '' AND coalesce(trim(manufacturer), '') = '' AND coalesce(trim(issue_date), '') = ''
        AND coalesce(trim(model), '') = '' AND coalesce(trim(status), '') = '' AND coalesce(trim(aircraft_type), '') = ''
        AND coalesce(trim(engine_type), '') = '' AND coalesce(trim(year), '') = '') AS bare
FROM planes
