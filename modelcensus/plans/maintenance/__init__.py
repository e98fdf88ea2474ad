"""Keeping stored versions and reports in step with the changes that follow an export."""
