-- The UTC time, cut to milliseconds, that the column `text` spells out.
CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE)::TIMESTAMP
     WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,7})?(Z|[+-]\d\d:\d\d)')
     THEN timezone('UTC', try_cast(regexp_replace(text, '(\.\d{3})\d+', '\1') AS TIMESTAMPTZ)) END
