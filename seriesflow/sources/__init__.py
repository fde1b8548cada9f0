"""Topics read as tables or streams."""
