-- Report-card lines per student and subject.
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
),
latest AS (
    SELECT student_id, subject, arg_max(num, entry_id) AS marks, min(entry_id) AS first_entry_id,
           count(*) AS n_entries
    FROM v WHERE reject_reason IS NULL GROUP BY student_id, subject
),
g AS (SELECT *, CASE WHEN marks >= 90 THEN 'A+' WHEN marks >= 80 THEN 'A' WHEN marks >= 70 THEN 'B' WHEN marks >= 60 THEN 'C' WHEN marks >= 50 THEN 'D' ELSE 'F' END AS grade FROM latest)
SELECT student_id, subject,
       CAST(row_number() OVER (PARTITION BY student_id ORDER BY first_entry_id) AS INTEGER) AS line_no,
       marks, grade,
       format('{:<15}: {:>5.1f} -> Grade {}', subject, marks, grade) AS line
FROM g
