SELECT source_file, source_row_number, loaded_at, trip_id FROM keyed
