-- same as daily_catch_up
