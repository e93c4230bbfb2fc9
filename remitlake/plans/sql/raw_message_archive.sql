-- Every raw profile message unchanged, with the UTC date of its publish time.
SELECT msg_id, publish_time, channel, payload, CAST(timezone('UTC', publish_time) AS DATE) AS arrival_date
FROM profile_messages
