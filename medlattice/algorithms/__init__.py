"""Graph algorithms on edge tables that tolerate hubs (high-degree nodes) and executor loss."""
