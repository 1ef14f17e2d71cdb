"""The rental star: dimension specs, the stored warehouse and the named jobs."""
