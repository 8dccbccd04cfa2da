-- State names as the census spells them, and their abbreviations.
CASE state WHEN 'New South Wales' THEN 'NSW'
           WHEN 'Victoria' THEN 'VIC'
           WHEN 'Tasmania' THEN 'TAS'
           WHEN 'Australian Capital Territory' THEN 'ACT'
           WHEN 'South Australia' THEN 'SA'
           WHEN 'Western Australia' THEN 'WA'
           WHEN 'Queensland' THEN 'QLD'
           ELSE 'OTH' END
