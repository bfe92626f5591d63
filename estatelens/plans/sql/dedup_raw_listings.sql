-- First scrape of each url (null urls form one group), then the first of
-- each (title, price text) among the survivors; first = smallest seq.
SELECT * FROM (
  SELECT * FROM raw_listings
  WHERE seq IN (SELECT min(seq) FROM raw_listings GROUP BY url)
) u
WHERE seq IN (
  SELECT min(seq) FROM raw_listings
  WHERE seq IN (SELECT min(seq) FROM raw_listings GROUP BY url)
  GROUP BY title, price_text
)
