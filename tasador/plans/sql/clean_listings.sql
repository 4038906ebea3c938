-- Clean listings: scope, repost dedup, surface, completeness, USD, per-segment trim, floor, geo imputation.
WITH {{stages}}
SELECT * EXCLUDE (surface, price_usd), surface, price_usd FROM clean
