"""DataFrame -> DataFrame operators shared by batch queries and streams."""
