SELECT * EXCLUDE (num_songs) FROM song_records
