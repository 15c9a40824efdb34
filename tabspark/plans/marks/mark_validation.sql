-- Every entry with its parsed value or the reason it is rejected.
WITH t AS (
    SELECT *, regexp_replace(marks, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM mark_entries
),
p AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                   THEN TRY_CAST(s AS DOUBLE) END AS num
    FROM t
),
v AS (
    SELECT entry_id, student_id, subject,
           CASE WHEN num IS NULL THEN 'not_a_number'
                WHEN isnan(num) OR num < 0 OR num > 100 THEN 'out_of_range' END AS reject_reason,
           num
    FROM p
)
SELECT entry_id, student_id, subject, CASE WHEN reject_reason IS NULL THEN num END AS value, reject_reason
FROM v
