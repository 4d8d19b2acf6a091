-- uses: new_artists
SELECT *, false AS inserted FROM stored_artists
UNION ALL
SELECT *, true FROM new_artists ANTI JOIN stored_artists USING (artist_id)
