-- uses: saved_entries, clean_catalog
SELECT id, popularity FROM clean_catalog ANTI JOIN saved_entries USING (id)
