"""Sources: raw JSON deliveries (log lines and catalog files) and their typed staging."""
