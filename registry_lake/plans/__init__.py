"""End-to-end jobs of the lake: staging, repair, marts, conversion, landing."""
