SELECT *
FROM (VALUES ('customers', 'full'), ('accounts', 'full'), ('transactions', 'incremental'),
             ('loans', 'full'), ('credit_bureau', 'full')) AS sources (source, load_type)
