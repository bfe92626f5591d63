-- Once every row has arrived, the maintained table equals the batch clean table.
SELECT * FROM clean_listings
