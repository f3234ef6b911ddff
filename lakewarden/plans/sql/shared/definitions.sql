-- Declared (is_new) and deployed definitions of the tables that are on both sides.
SELECT * FROM (
    SELECT DISTINCT true AS is_new, * FROM declared_tables
    UNION ALL BY NAME
    SELECT false AS is_new, * FROM catalog_tables WHERE table_type <> 'VIRTUAL_VIEW')
QUALIFY count(*) OVER (PARTITION BY db_name, table_name) = 2
