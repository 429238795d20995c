"""Reading and writing the cricket tables and their raw inputs."""
