-- Typed listings: every raw row, NaN read as NULL.
WITH {{stages}}
SELECT * FROM raw
