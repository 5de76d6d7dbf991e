-- Every message with its event fields, as far as they can be read.
WITH objects AS MATERIALIZED (
    SELECT log_partition, log_offset, body
    FROM (SELECT *, try(decode(value)) AS body FROM topic_messages)
    WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
), members AS MATERIALIZED (
    SELECT log_partition, log_offset, m.key AS field, m.type, m.value AS json, m.value ->> '$' AS text
    FROM objects LEFT JOIN LATERAL json_each(body) AS m ON true
    QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset, m.key ORDER BY m.id DESC) = 1
), times AS (
    SELECT log_partition, log_offset,
           CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN
                    CASE WHEN text::HUGEINT BETWEEN -62135596800 AND 3093527980799 THEN text::BIGINT * 1000000 END
                WHEN type = 'VARCHAR' AND p.day >= '0001' THEN epoch_us(try_cast(left(p.day || '-01-01', 10) AS DATE))
                     + 1000000 * (('0' || p.h)::BIGINT * 3600 + ('0' || p.m)::BIGINT * 60 + ('0' || p.s)::BIGINT)
                     + rpad(p.fraction, 6, '0')::BIGINT
                     - (p.sign || '60000000')::BIGINT * (('0' || p.zone_h)::BIGINT * 60 + ('0' || p.zone_m)::BIGINT)
           END AS micros
    FROM (SELECT *, regexp_extract(
              text,
              '^(\d{4}(?:-\d\d)?$|\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?)?(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?$',
              ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p
          FROM members WHERE field = 'event_time')
), entries AS (
    SELECT log_partition, log_offset, m.key, concat_ws('=', m.key, m.value ->> '$') AS entry
    FROM (SELECT log_partition, log_offset, json AS object FROM members WHERE field = 'metadata' AND type = 'OBJECT')
    LEFT JOIN LATERAL json_each(object) AS m ON true
    QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset, m.key ORDER BY m.id DESC) = 1
)
SELECT t.*, coalesce(readable, false) AS readable, event_id, event_type, user_id, source,
       make_timestamptz(micros) AS event_time, metadata_text
FROM topic_messages AS t
LEFT JOIN (SELECT log_partition, log_offset, true AS readable,
                  max(text) FILTER (field = 'event_id') AS event_id,
                  max(text) FILTER (field = 'event_type') AS event_type,
                  max(text) FILTER (field = 'user_id') AS user_id,
                  max(text) FILTER (field = 'source') AS source
           FROM members GROUP BY log_partition, log_offset) USING (log_partition, log_offset)
LEFT JOIN times USING (log_partition, log_offset)
LEFT JOIN (SELECT log_partition, log_offset, string_agg(entry, ';' ORDER BY key) AS metadata_text
           FROM entries GROUP BY ALL) USING (log_partition, log_offset)
