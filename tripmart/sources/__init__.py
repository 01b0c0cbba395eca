"""Reading delivered tables and writing the layers and warehouse tables."""
