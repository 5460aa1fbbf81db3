"""Dashboard-ready tables, views and functions over the sales star schema and the wholesale system."""
