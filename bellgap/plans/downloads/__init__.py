"""Jobs that turn raw downloads into the saved equity list, daily metrics and five-minute bars."""
