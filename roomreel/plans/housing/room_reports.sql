The four room reports: the default query file of the housing job.
Students are summarised per room before the join, so that a very large room does not overload one task.

-- @room_student_counts
WITH occupancy AS (
    SELECT room, COUNT(*) AS occupants FROM students GROUP BY room
)
SELECT r.id, r.name, COALESCE(o.occupants, 0) AS students_count
FROM rooms r LEFT JOIN occupancy o ON o.room = r.id
ORDER BY r.id;

-- @rooms_lowest_average_age
WITH ages AS (
    SELECT room, EXTRACT(YEAR FROM AGE(birthday)) AS years FROM students
), means AS (
    SELECT room, AVG(years) AS average_age FROM ages GROUP BY room
)
SELECT r.id, r.name, m.average_age
FROM rooms r LEFT JOIN means m ON m.room = r.id
ORDER BY m.average_age NULLS LAST, r.id
LIMIT 5;

-- @rooms_largest_age_difference
WITH ages AS (
    SELECT room, EXTRACT(YEAR FROM AGE(birthday)) AS years FROM students
), spans AS (
    SELECT room, (MAX(years) - MIN(years))::float8 AS age_difference FROM ages GROUP BY room
)
SELECT r.id, r.name, s.age_difference
FROM rooms r JOIN spans s ON s.room = r.id
ORDER BY s.age_difference DESC NULLS FIRST, r.id
LIMIT 5;

-- @rooms_with_mixed_sexes
SELECT id, name
FROM rooms
WHERE id IN (SELECT room FROM students GROUP BY room HAVING MIN(sex) <> MAX(sex));
