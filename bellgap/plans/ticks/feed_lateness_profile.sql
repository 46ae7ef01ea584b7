SELECT trade_date, deadline_minutes, count(*) AS trades,
    count(*) FILTER (
        received_at > time_bucket(INTERVAL 5 MINUTE, traded_at) + to_minutes(deadline_minutes)
    ) AS late_trades,
    late_trades / count(*) AS late_share
FROM (SELECT *, unnest([6, 10, 15, 30, 60, 1440]) AS deadline_minutes FROM trades)
GROUP BY trade_date, deadline_minutes
