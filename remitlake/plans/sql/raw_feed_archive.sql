-- Every raw feed row unchanged, with the UTC date of its arrival.
SELECT *, CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_date FROM remit_feed
