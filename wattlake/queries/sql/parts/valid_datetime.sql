-- Whether the column "stamp" is a real YYYY-MM-DDTHH:MM:SS with optional fraction and offset.
coalesce(
    regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
    AND try_cast(stamp[1:10] AS DATE) >= DATE '0001-01-01',
    false
)
