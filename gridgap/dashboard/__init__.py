"""Dashboard tables, ready for use in any charting tool."""
