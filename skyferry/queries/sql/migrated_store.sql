-- The stored facts that belong to an accepted table's provider and station.
-- uses: keyed_store, screen_tables
SELECT * FROM keyed_store f
WHERE namespace = '1,2,3' AND EXISTS (
    SELECT 1 FROM screen_tables t WHERE status = 'accepted' AND t.dataprovider = f.dataprovider AND station = placename
)
