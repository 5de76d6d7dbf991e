-- The form and the instant of every non-null posted time.
WITH split AS (
    SELECT request_id,
           CASE WHEN type = 'VARCHAR' THEN regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) END AS p,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR (type = 'VARCHAR' AND regexp_full_match(text, '-?\d+(\.\d+)?'))
                THEN try_cast(text AS DECIMAL(30, 14)) END AS number
    FROM {{request_members}}
    WHERE field = 'event_time' AND type <> 'NULL'
), measured AS (
    SELECT request_id,
           CASE WHEN number IS NULL THEN 'iso'
                WHEN abs(number) > 20000000000 THEN 'epoch_millis' ELSE 'epoch_seconds' END AS form,
           CASE WHEN abs(number) > 20000000000 THEN round(number * 1000)::HUGEINT
                WHEN number IS NOT NULL THEN round(number * 1000000)::HUGEINT
                WHEN p.day >= '0001' THEN epoch_us(try_cast(p.day AS DATE))
                     + 1000000 * (('0' || p.h)::BIGINT * 3600 + ('0' || p.m)::BIGINT * 60 + ('0' || p.s)::BIGINT)
                     + rpad(p.fraction, 6, '0')::BIGINT
                     - (p.sign || '60000000')::BIGINT * (('0' || p.zone_h)::BIGINT * 60 + ('0' || p.zone_m)::BIGINT)
           END AS micros
    FROM split
)
SELECT request_id, CASE WHEN in_range THEN form ELSE 'invalid' END AS form,
       make_timestamptz(CASE WHEN in_range THEN micros END::BIGINT) AS event_time
FROM (SELECT *, micros BETWEEN -62135596800000000 AND 253402300799999999 AS in_range FROM measured)
