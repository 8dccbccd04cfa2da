CASE WHEN trim(postcode, ' ') <> ''
      AND trim(street_name, ' ') <> ''
      AND trim(street_number, ' ') <> ''
     THEN [lower(trim(part, ' '))
           FOR part IN [postcode, street_name, street_number, coalesce(unit_number, '')]] END
