-- Linear exposures of every conformed client over 2026-11-02 to 2026-12-13.
-- include _linear_rows AS r
SELECT DISTINCT * EXCLUDE (ord_nbr) FROM r
