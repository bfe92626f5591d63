-- Day, full month name and year after collapsing white space.
SELECT seq, d AS created_date, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
  strftime(d, '%Y-%m') AS year_month FROM (
  SELECT seq, CAST(try_strptime(regexp_replace(regexp_replace(created_text,
      '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g'), '^ | $', '', 'g'),
      '%d %B %Y') AS DATE) AS d
  FROM raw_listings)
