-- Snapshot objects whose key ends in '.csv' exactly.
SELECT bucket, object_key, last_modified, size_bytes FROM thermo_objects WHERE ends_with(object_key, '.csv')
