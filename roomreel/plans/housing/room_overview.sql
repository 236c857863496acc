What the loaded tables hold, room by room.

-- @room_overview
SELECT rooms.id, rooms.name, COALESCE(housed.students_count, 0) AS students_count, housed.latest_birthday
FROM rooms
LEFT JOIN (
    SELECT room, COUNT(*) AS students_count, MAX(birthday) AS latest_birthday FROM students GROUP BY room
) housed ON housed.room = rooms.id;
