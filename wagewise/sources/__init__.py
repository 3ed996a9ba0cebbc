"""Sources and sinks: landed tables, catalog, CSV, JDBC and workbook decoding."""
