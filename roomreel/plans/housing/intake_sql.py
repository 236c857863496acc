"""DuckDB reference queries for `intake`, used to compute expected results in tests."""

# Common table expressions that build `checked`, which holds each record's typed fields and `faults`.
CHECKED_RECORDS = r"""
objects AS (
    SELECT record_id, entity, payload FROM intake_records
    WHERE entity IN ('rooms', 'students') AND json_valid(payload) AND regexp_matches(payload, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
), members AS (
    SELECT record_id, entity, m.key AS field, m.value ->> '$' AS text,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN m.type = 'VARCHAR' THEN 'string' ELSE lower(m.type) END AS json_type
    FROM objects, json_each(payload) m
    QUALIFY row_number() OVER (PARTITION BY record_id, m.key ORDER BY m.id DESC) = 1
), declared AS (
    SELECT record_id, unnest(['id', 'name', 'birthday', 'sex', 'room'][:if(entity = 'rooms', 2, 5)]) AS field
    FROM objects
), readings AS (
    SELECT record_id, field, text, coalesce(json_type, 'null') AS json_type,
           CASE WHEN json_type = 'boolean' THEN (text = 'true')::DOUBLE
                WHEN json_type = 'number' OR regexp_full_match(text, '[ \t\r\n]*[+-]?\d+(\.0+)?[ \t\r\n]*')
                THEN try_cast(text AS DOUBLE) END AS number,
           if(json_type = 'number' OR regexp_full_match(text, '[+-]?\d+(\.\d+)?'),
              try_cast(text AS DECIMAL(27, 12)), NULL) AS epoch,
           regexp_extract(text, '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?'
                                || '(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?)?$',
                          ['day', 'minute', 'second', 'sign', 'hours', 'minutes']) AS iso
    FROM declared LEFT JOIN members USING (record_id, field)
), moments AS (
    SELECT *, coalesce(
        make_timestamp(round(epoch * if(abs(epoch) > 20000000000, 1000, 1000000))::BIGINT),
        try_cast(if(iso.day >= '0001', iso.day, NULL) || ' ' || coalesce(nullif(iso.minute, ''), '00:00')
                 || coalesce(nullif(iso.second[:10], ''), ':00') AS TIMESTAMP)
        - to_minutes(coalesce(try_cast(iso.sign || iso.hours AS INT) * 60
                              + try_cast(iso.sign || iso.minutes AS INT), 0))
    ) AS moment
    FROM readings
), judged AS (
    SELECT *, CASE
        WHEN json_type = 'null' THEN 'missing'
        WHEN field IN ('id', 'room') AND number = floor(number)
            THEN if(number BETWEEN -2147483648 AND 2147483647, 'ok', 'limit')
        WHEN field = 'name' AND json_type = 'string' THEN if(length(text) <= 255, 'ok', 'limit')
        WHEN field = 'birthday' AND year(moment) BETWEEN 1 AND 9999 THEN 'ok'
        WHEN field = 'sex' AND text IN ('M', 'F') THEN 'ok'
        ELSE 'invalid' END AS status
    FROM moments
), checked AS (
    SELECT record_id, file_id, entity, arrived_at, payload,
           (max(number) FILTER (field = 'id' AND status = 'ok'))::BIGINT AS id,
           max(text) FILTER (field = 'name') AS name,
           max(moment) FILTER (field = 'birthday' AND status = 'ok') AS birthday,
           max(text) FILTER (field = 'sex') AS sex,
           (max(number) FILTER (field = 'room' AND status = 'ok'))::BIGINT AS room,
           if(count(field) = 0, ['not_object'], coalesce(
               list(field || ':' || status ORDER BY list_position(['id', 'name', 'birthday', 'sex', 'room'], field))
               FILTER (status <> 'ok'), [])) AS faults
    FROM intake_records LEFT JOIN judged USING (record_id)
    WHERE entity IN ('rooms', 'students')
    GROUP BY record_id, file_id, entity, arrived_at, payload
), valid AS (
    SELECT * FROM checked WHERE len(faults) = 0
)"""

COERCE_INTAKE_INTEGERS = f"""
WITH {CHECKED_RECORDS}
SELECT record_id, field, status, if(status = 'ok', number, NULL)::BIGINT AS value
FROM judged WHERE field IN ('id', 'room')
"""

COERCE_INTAKE_BIRTHDAYS = f"""
WITH {CHECKED_RECORDS}
SELECT record_id, status, if(status = 'ok', moment, NULL) AS birthday FROM judged WHERE field = 'birthday'
"""

VALIDATE_ROOM_RECORDS = f"WITH {CHECKED_RECORDS} SELECT record_id, id, name FROM valid WHERE entity = 'rooms'"

VALIDATE_STUDENT_RECORDS = f"""
WITH {CHECKED_RECORDS}
SELECT record_id, id, name, birthday, sex, room FROM valid WHERE entity = 'students'
"""

QUARANTINE_REJECTED_RECORDS = f"""
WITH {CHECKED_RECORDS}
SELECT record_id, entity, payload, faults FROM checked WHERE len(faults) > 0
"""

INTAKE_FIELD_PROFILE = f"""
WITH {CHECKED_RECORDS}
SELECT entity, field, json_type, count(*) AS records, min(record_id) AS first_record_id,
       field IN ('id', 'name') OR (entity = 'students' AND field IN ('birthday', 'sex', 'room')) AS declared
FROM members GROUP BY entity, field, json_type
"""
