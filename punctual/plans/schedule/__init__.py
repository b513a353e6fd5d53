"""The loaded timetable and its geometry."""
