-- The listing fields of the JSON column `payload`.
TRY_CAST(regexp_extract(payload -> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
payload ->> 'propertyDetailsUrl' AS property_details_url,
payload ->> 'result' AS result,
TRY_CAST(regexp_extract(payload -> 'price', '^-?[0-9]+$') AS BIGINT) AS price,
payload ->> 'propertyType' AS property_type,
TRY_CAST(regexp_extract(payload -> 'bedrooms', '^-?[0-9]+$') AS BIGINT) AS bedrooms,
TRY_CAST(regexp_extract(payload -> 'bathrooms', '^-?[0-9]+$') AS BIGINT) AS bathrooms,
TRY_CAST(regexp_extract(payload -> 'carspaces', '^-?[0-9]+$') AS BIGINT) AS carspaces,
payload ->> 'unitNumber' AS unit_number,
payload ->> 'streetNumber' AS street_number,
payload ->> 'streetName' AS street_name,
payload ->> 'streetType' AS street_type,
payload ->> 'suburb' AS suburb,
payload ->> 'state' AS state,
payload ->> 'postcode' AS postcode,
TRY_CAST(regexp_extract(payload -> '$.geoLocation.latitude', '^[-0-9].*') AS DOUBLE) AS latitude,
TRY_CAST(regexp_extract(payload -> '$.geoLocation.longitude', '^[-0-9].*') AS DOUBLE) AS longitude,
payload ->> 'agencyId' AS agency_id,
payload ->> 'agencyName' AS agency_name,
payload ->> 'agencyProfilePageUrl' AS agency_profile_page_url,
payload ->> 'agent' AS agent
