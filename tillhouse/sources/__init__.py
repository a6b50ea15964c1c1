"""Sources and sinks for sales lines: drop folders, warehouse tables and relational databases."""
