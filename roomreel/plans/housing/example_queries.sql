A query file to copy and adapt. The queries are plain PostgreSQL over the tables rooms and students.

-- @students_by_age
SELECT EXTRACT(YEAR FROM AGE(CURRENT_DATE, birthday))::int AS "Age", COUNT(*)
FROM students
GROUP BY 1
ORDER BY 1;

-- @births_by_decade_and_weekday
SELECT EXTRACT(YEAR FROM birthday)::int - EXTRACT(YEAR FROM birthday)::int % 10 AS decade,
       EXTRACT(DOW FROM birthday) AS weekday,
       COUNT(*) AS students
FROM students
GROUP BY 1, 2
ORDER BY decade DESC, weekday;

-- @share_of_women_by_room
SELECT room, ROUND((COUNT(*) FILTER (WHERE sex = 'F'))::numeric / COUNT(*), 3) AS women
FROM students
GROUP BY room
ORDER BY women DESC, room DESC;

-- @days_between_eldest_and_youngest
SELECT r.id, r.name || ' (no. ' || r.id::text || ')' AS label, spans.days
FROM rooms r
JOIN (
    SELECT room, EXTRACT(EPOCH FROM MAX(birthday) - MIN(birthday)) / 86400 AS days
    FROM students
    GROUP BY room
) spans ON spans.room = r.id
ORDER BY spans.days DESC, r.id;

-- @empty_halls
SELECT id, name
FROM rooms r
LEFT JOIN (SELECT DISTINCT room FROM students) occupied ON occupied.room = r.id
WHERE name ILIKE '%hall%' AND occupied.room IS NULL
ORDER BY id;
