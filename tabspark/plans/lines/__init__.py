"""Line-fit jobs over series of points."""
