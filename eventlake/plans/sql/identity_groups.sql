WITH RECURSIVE sightings AS (
    SELECT DISTINCT user_id, nullif(metadata['device_id'], '') AS device
    FROM bronze_events WHERE user_id NOT IN ('', 'guest')
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM sightings AS a JOIN sightings AS b USING (device)
), reachable(user_id, linked) AS (
    SELECT user_id, user_id FROM sightings
    UNION
    SELECT user_id, other FROM reachable JOIN links ON linked = one
), members AS (
    SELECT user_id, min(linked) AS group_id FROM reachable GROUP BY user_id
)
SELECT *
FROM members
JOIN (SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT device) AS group_devices
      FROM members JOIN sightings USING (user_id) GROUP BY group_id) USING (group_id)
