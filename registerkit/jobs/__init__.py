"""Jobs that modify a store. Each commits its changes atomically."""
