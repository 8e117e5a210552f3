"""Feed readers and the warehouse's file layout (archives, current tables, layer tables)."""
