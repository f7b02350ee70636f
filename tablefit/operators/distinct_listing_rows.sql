-- Each distinct listings row once.
SELECT DISTINCT * FROM listings
