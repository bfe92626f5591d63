-- Successful index pages (latest fetch per number) below the first page without cards.
WITH s AS (
  SELECT page_id, page_num,
    CAST(len(regexp_extract_all(html, '<div\s[^>]*class="(?:[^"]*\s)?listing-card(?:\s[^"]*)?"[^>]*>')) AS INTEGER) AS card_count
  FROM scraped_pages WHERE kind = 'index' AND status = 200 AND html IS NOT NULL AND page_num IS NOT NULL),
l AS (SELECT * FROM s WHERE page_id IN (SELECT max(page_id) FROM s GROUP BY page_num)),
e AS (SELECT min(page_num) AS e FROM l WHERE card_count = 0)
SELECT page_num, page_id, card_count FROM l WHERE (SELECT e FROM e) IS NULL OR page_num < (SELECT e FROM e)
