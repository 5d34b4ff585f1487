CASE
    WHEN lower(@unpadded($1)) IN ('t', 'true', 'y', 'yes', '1') THEN true
    WHEN lower(@unpadded($1)) IN ('f', 'false', 'n', 'no', '0') THEN false
END
