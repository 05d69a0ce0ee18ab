"""Jobs that build and maintain the warehouse: full loads, incremental loads, upserts and exports."""
