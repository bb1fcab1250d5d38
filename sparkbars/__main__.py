from sparkbars.cli import main

main()
