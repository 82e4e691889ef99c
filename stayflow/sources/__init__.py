"""Sources and sinks: declared-schema table readers, workbook folders, CSV, JSON reports, model bundles."""
