-- Size, price and bedrooms of clean listings with a bedroom count.
SELECT seq, size_sqm, price_millions, bedrooms FROM clean_listings WHERE bedrooms IS NOT NULL
