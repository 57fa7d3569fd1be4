"""I/O for warehouse tables, imported text files and streaming feeds."""
