SELECT weekday::INT AS weekday, hour_of_day::INT AS hour_of_day, count(event_time) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT event_time::DATE) AS active_dates,
       count(event_time) / nullif(sum(count(event_time)) OVER (), 0) AS share
FROM (SELECT * FROM range(1, 8) AS days(weekday), range(24) AS hours(hour_of_day)) AS cells
LEFT JOIN bronze_events ON weekday = isodow(event_time) AND hour_of_day = hour(event_time)
GROUP BY cells.weekday, cells.hour_of_day
