"""Business rules as DataFrame transformations, shared by the streaming jobs and batch reports."""
